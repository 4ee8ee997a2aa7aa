from postingflow.cli import main

main()
