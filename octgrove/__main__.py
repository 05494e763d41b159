from octgrove.cli import main

main()
