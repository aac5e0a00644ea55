"""Entry point for ``python -m addrecon``."""

from addrecon.cli import main

main()
