"""Parse hand-edited YAML instrument lists in the following format:

stocks:
  - symbol: "ACME.X"
    company_name: "Acme Ltd"
    sector: "Machinery"
    exchange: "X"
"""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from marketframe.operators.skew import repartition_for_parallelism
from marketframe.schemas import INSTRUMENT_COLUMNS, TEXT
from marketframe.scratch import materialize
from marketframe.sources.text_files import read_text_files

try:
    import yaml
except ImportError:
    yaml = None


def basket_entries(files_df: DataFrame) -> DataFrame:
    """Return one row per list entry, numbered from 1, with status `ok` or `incomplete`.

    A file without entries produces one row numbered 0, with status `unreadable` or `no_stocks`, so
    that a bad edit is reported instead of silently dropping instruments.
    """
    if yaml is None:
        raise ImportError("Reading YAML instrument lists needs the package PyYAML.")
    parse_udf = F.pandas_udf(_parse_bodies, ArrayType(ArrayType(TEXT)))
    parsed_df = repartition_for_parallelism(files_df, "file_id").select(
        "file_id", parse_udf("body").alias("entries")
    )
    entries_df = parsed_df.select(
        "file_id",
        F.col("entries").isNull().alias("unreadable"),
        F.posexplode_outer("entries").alias("index", "fields"),
    )
    fields = F.col("fields")
    status = (
        F.when(F.col("unreadable"), "unreadable")
        .when(fields.isNull(), "no_stocks")
        .when(F.exists(fields, F.isnull), "incomplete")
        .otherwise("ok")
    )
    return entries_df.select(
        "file_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("entry_no"),
        status.alias("status"),
        *(fields[index].alias(name) for index, name in enumerate(INSTRUMENT_COLUMNS)),
    )


def read_instrument_list(spark: SparkSession, path: str) -> DataFrame:
    """Read an instrument list from a YAML file or directory. Raise ValueError on invalid YAML."""
    files_df = read_text_files(spark, path, "*.{yaml,yml}")
    entries_df = materialize(basket_entries(files_df))
    unreadable_df = files_df.join(
        entries_df.where(F.col("status") == "unreadable"), "file_id", "left_semi"
    )
    if invalid_file := unreadable_df.select("file_path").first():
        raise ValueError(f"{invalid_file.file_path} is not valid YAML")
    entry_id = (F.shiftleft("file_id", 31) + F.col("entry_no")).alias("entry_id")
    return entries_df.where(F.col("entry_no") > 0).select(entry_id, *INSTRUMENT_COLUMNS)


def _parse_bodies(bodies: pd.Series) -> pd.Series:
    loader = _fast_safe_loader() if yaml.__with_libyaml__ else yaml.SafeLoader
    return bodies.map(lambda body: _parse_entries(body, loader))


def _fast_safe_loader() -> type:
    """Return a loader that combines the C parser with the Python composer.

    The Python composer raises an exception on deeply nested input that would crash the C composer.
    """

    class Loader(yaml.composer.Composer, yaml.CSafeLoader):
        def __init__(self, text: str) -> None:
            yaml.CSafeLoader.__init__(self, text)
            yaml.composer.Composer.__init__(self)

    return Loader


def _parse_entries(body: str | None, loader: type) -> list[list[str | None]] | None:
    """Return the four fields of each entry, or None if the file isn't a single valid YAML document.

    Only the node graph is composed. Values of other keys are never constructed, so invalid dates
    or unknown tags in them don't cause errors.
    """
    try:
        stocks = _fields(yaml.compose(body or "", loader)).get("stocks")
        entries = map(
            _fields, stocks.value if isinstance(stocks, yaml.SequenceNode) else []
        )
        return [
            [_node_text(entry.get(name)) for name in INSTRUMENT_COLUMNS]
            for entry in entries
        ]
    except (yaml.YAMLError, RecursionError, ValueError, OverflowError):
        return None


def _fields(node: object) -> dict[str | None, object]:
    """Convert a mapping node to a dict, resolving merge keys. Return `{}` for other nodes."""
    if not isinstance(node, yaml.MappingNode):
        return {}
    yaml.constructor.SafeConstructor().flatten_mapping(node)
    return {_node_text(key): value for key, value in node.value}


def _node_text(node: object) -> str | None:
    """Return a string node's value, or None for other nodes.

    YAML escapes can produce surrogates, which are replaced because UTF-8 can't encode them.
    """
    if (
        isinstance(node, yaml.ScalarNode)
        and node.tag == yaml.resolver.Resolver.DEFAULT_SCALAR_TAG
    ):
        return node.value.encode(errors="replace").decode()
    return None
