"""Entry point for ``python -m wordtide``."""

from wordtide.cli import main

if __name__ == "__main__":
    main()
