from lodgelens.cli import main

main()
