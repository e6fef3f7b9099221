"""Run a job with `python -m cataloom`, or pass this file to spark-submit."""

from cataloom.cli import main

if __name__ == "__main__":
    main()
