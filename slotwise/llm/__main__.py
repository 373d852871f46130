"""Entry point for ``python -m slotwise.llm``."""

from slotwise.llm.cli import main

if __name__ == "__main__":
    main()
