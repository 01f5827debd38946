"""`python -m epiloom.llm JOB DATA_DIR` runs one of the corpus jobs."""

from epiloom.cli import find_public_functions, main
from epiloom.llm import queries

if __name__ == "__main__":
    main(functions=find_public_functions(queries, "spark", "data_dir"))
