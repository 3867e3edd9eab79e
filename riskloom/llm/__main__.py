"""Run a corpus job with ``python -m riskloom.llm``."""

from riskloom.cli import main
from riskloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
