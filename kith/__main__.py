"""Entry point for ``python -m kith``."""

from kith.cli import main

if __name__ == "__main__":
    main()
