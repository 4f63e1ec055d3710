"""Entry point for running corpus queries with ``python -m cuadre.llm``."""

from cuadre.llm.cli import main

if __name__ == "__main__":
    main()
