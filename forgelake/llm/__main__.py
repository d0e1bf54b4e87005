from forgelake.cli import get_public_functions, run_command
from forgelake.llm import jobs

if __name__ == "__main__":
    run_command(get_public_functions(jobs))
