"""Predefined analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.analytics import (
    calendars,
    clipping,
    corporate_actions,
    indicators,
    market,
    portfolios,
    similarity,
    sketches,
)
from marketframe.dataset import DEFAULT_RUN, Dataset
from marketframe.operators.facts import WIDE_RETURN_TYPE, daily_returns, date_bounds
from marketframe.schemas import RETURN
from marketframe.settings import RunSettings
from marketframe.sources.baskets import basket_entries


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return calendars.resample_bars(Dataset(spark, data_dir).tracked_prices())


def preset_period_returns(
    spark: SparkSession, data_dir: str, run_settings: RunSettings = DEFAULT_RUN
) -> DataFrame:
    """Compute each symbol's one-month, three-month and year-to-date returns."""
    dataset = Dataset(spark, data_dir)
    return calendars.compute_preset_period_returns(
        dataset.prices(), dataset.dimension(), run_settings.run_date
    )


def forward_filled_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all symbols to a weekday calendar, forward-filling closes over holidays and gaps."""
    dataset = Dataset(spark, data_dir)
    latest_date = date_bounds(dataset.prices(), dataset.dimension())["d_max"]
    return calendars.forward_fill_closes(dataset.tracked_prices(), latest_date)


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a close crosses its 7-row moving average."""
    return indicators.find_ma_crossovers(Dataset(spark, data_dir).facts())


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annualised volatility over a rolling window of 20 daily returns."""
    return indicators.compute_rolling_volatility(
        Dataset(spark, data_dir).returns(RETURN)
    )


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing 52-week high and low, flagging new highs and lows."""
    return indicators.compute_rolling_extremes(
        Dataset(spark, data_dir).tracked_prices()
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return indicators.compute_max_drawdowns(Dataset(spark, data_dir).tracked_prices())


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol traded at least three times its trailing median volume."""
    return indicators.find_volume_spikes(Dataset(spark, data_dir).tracked_prices())


def exponential_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-row and 26-row exponential moving averages of the close."""
    return indicators.compute_ema(Dataset(spark, data_dir).tracked_prices())


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-row relative strength index."""
    return indicators.compute_rsi(Dataset(spark, data_dir).tracked_prices())


def split_adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust stored prices for later splits so that splits do not appear as price drops."""
    dataset = Dataset(spark, data_dir)
    return corporate_actions.adjust_for_splits(
        dataset.prices(), dataset.table("feed_bars")
    )


def total_return_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price returns and total returns adjusted for splits and dividends."""
    dataset = Dataset(spark, data_dir)
    return corporate_actions.compute_total_returns(
        dataset.tracked_prices(), dataset.table("feed_bars")
    )


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted daily index for each sector."""
    dataset = Dataset(spark, data_dir)
    return market.compute_sector_index(dataset.returns(), dataset.dimension())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers per exchange and trading day."""
    dataset = Dataset(spark, data_dir)
    return market.get_top_movers(dataset.facts(), dataset.dimension())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's daily advancing and declining counts and advance-decline line."""
    dataset = Dataset(spark, data_dir)
    return market.compute_daily_breadth(
        dataset.facts(WIDE_RETURN_TYPE), dataset.dimension()
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover by exchange, sector and month, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return market.compute_turnover_rollup(dataset.prices(), dataset.dimension())


def primary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For companies with multiple listings, find the most traded one and the price gaps to it."""
    dataset = Dataset(spark, data_dir)
    return market.compute_listing_price_gaps(dataset.prices(), dataset.dimension())


def monthly_return_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by monthly return and assign deciles."""
    return market.rank_monthly_returns(Dataset(spark, data_dir).tracked_prices())


def beta_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta relative to the rest of its exchange."""
    dataset = Dataset(spark, data_dir)
    return market.compute_market_betas(dataset.returns(), dataset.dimension())


def backtest_trend_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each symbol while it closes above its moving average vs. buy-and-hold."""
    return portfolios.run_trend_backtest(
        Dataset(spark, data_dir).facts(WIDE_RETURN_TYPE)
    )


def basket_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio volatility, value at risk and expected shortfall for each YAML basket."""
    dataset = Dataset(spark, data_dir)
    entries = basket_entries(dataset.table("basket_files"))
    return portfolios.compute_basket_risk(
        entries, dataset.prices(), dataset.dimension()
    )


def clipped_return_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's mean return and standard deviation after iterative sigma clipping."""
    dataset = Dataset(spark, data_dir)
    return clipping.compute_sigma_clipped_stats(dataset.returns(), dataset.dimension())


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's three most correlated peers in the same sector and exchange."""
    dataset = Dataset(spark, data_dir)
    return similarity.find_correlated_peers(dataset.returns(), dataset.dimension())


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster highly correlated symbols, such as secondary listings and share classes."""
    dataset = Dataset(spark, data_dir)
    return similarity.cluster_by_correlation(dataset.returns(), dataset.dimension())


def approx_lookalike_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored symbols, tracked or not, with near-identical return series."""
    return similarity.find_similar_pairs(
        daily_returns(Dataset(spark, data_dir).prices())
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and tail quantiles of daily returns, per sector and market-wide."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_sector_quantiles(dataset.returns(), dataset.dimension())


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of symbols and bars delivered by the feed."""
    return sketches.estimate_daily_coverage(Dataset(spark, data_dir).table("feed_bars"))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: symbols with a large share of each week's vendor deliveries."""
    return sketches.find_weekly_heavy_hitters(
        Dataset(spark, data_dir).table("feed_bars")
    )
