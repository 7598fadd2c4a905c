from riskframe.cli import main
from riskframe.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
