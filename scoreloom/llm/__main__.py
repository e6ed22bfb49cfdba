"""Run a corpus job from the command line: ``python -m scoreloom.llm JOB --data FOLDER --output FOLDER``."""

from scoreloom.cli import main
from scoreloom.llm import embedding_queries, queries

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in queries.JOBS + embedding_queries.JOBS})
