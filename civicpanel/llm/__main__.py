"""Run a corpus job from the command line: ``python -m civicpanel.llm JOB SOURCE_DIR [options]``."""

from civicpanel.cli import main
from civicpanel.llm import jobs

JOBS = {name: getattr(jobs, name) for name in jobs.__all__}

if __name__ == "__main__":
    main(
        commands=JOBS,
        prog="civicpanel.llm",
        description="Prepare a text corpus for training language models.",
    )
