"""The command line of the corpus jobs: `python -m tallyhouse.llm JOB DATA_DIR`."""

from tallyhouse import catalog, cli
from tallyhouse.llm import queries

if __name__ == "__main__":
    cli.main(commands=catalog.get_module_jobs(queries))
