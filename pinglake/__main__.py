"""CLI entry point for `python -m pinglake` and spark-submit."""

from pinglake.cli import main

raise SystemExit(main())
