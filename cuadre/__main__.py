"""Entry point for ``python -m cuadre JOB --source FOLDER``."""

from cuadre.cli import main

if __name__ == "__main__":
    main()
