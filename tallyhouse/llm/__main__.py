"""Run a corpus job: ``python -m tallyhouse.llm JOB DATA_DIR``."""

import sys

from tallyhouse.cli import main, get_public_functions
from tallyhouse.llm import jobs

if __name__ == "__main__":
    sys.exit(main(commands=get_public_functions(jobs)))
