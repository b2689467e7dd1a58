"""Command-line entry point for the corpus jobs: ``python -m replaylake.llm <job> <data_dir> [options]``."""

import sys

from replaylake.cli import main
from replaylake.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
