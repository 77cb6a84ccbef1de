"""Entry point for ``python -m offblock``."""

from offblock.cli import main

if __name__ == "__main__":
    main()
