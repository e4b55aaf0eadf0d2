"""Entry point for `python -m airledger` and spark-submit."""

from airledger.cli import main

main()
