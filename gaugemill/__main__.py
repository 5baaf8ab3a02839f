"""CLI entry point: ``python -m gaugemill`` or ``spark-submit gaugemill/__main__.py``."""

from gaugemill.cli import main

if __name__ == "__main__":
    main()
