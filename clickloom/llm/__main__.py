"""Command-line interface: ``python -m clickloom.llm JOB INPUT_DIR OUTPUT_DIR``."""

from clickloom.cli import main
from clickloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
