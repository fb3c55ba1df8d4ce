"""Entry point for `python -m tabletree`. This file can also be passed to `spark-submit`."""

from tabletree.cli import main

if __name__ == "__main__":
    main()
