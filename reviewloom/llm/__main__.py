"""Entry point for `python -m reviewloom.llm` and `spark-submit`."""

from reviewloom.llm.cli import main

if __name__ == "__main__":
    main()
