"""``python -m citystream``: see :mod:`citystream.cli`."""

from citystream.cli import main

main()
