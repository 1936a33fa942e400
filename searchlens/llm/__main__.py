from searchlens.cli import main
from searchlens.llm import queries

main(modules=[queries])
