"""Lets the corpus jobs run as `python -m tabletree.llm`, or as this file through `spark-submit`."""

from tabletree.llm.cli import COMMANDS

if __name__ == "__main__":
    COMMANDS.run()
