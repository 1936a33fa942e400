from searchlens.cli import main

main()
