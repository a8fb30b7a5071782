"""Entry point for `python -m marketframe` and for `spark-submit`."""

import sys

from marketframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
