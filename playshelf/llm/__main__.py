from playshelf.cli import main
from playshelf.llm import queries

main(modules=[queries])
