"""Entry point for ``python -m slotwise``. This file can also be passed to spark-submit."""

from slotwise.cli import main

if __name__ == "__main__":
    main()
