"""Run a job with `python -m feedlake`, or by passing this file to `spark-submit`."""

import sys

from feedlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
