from blocklens.cli import main

main()
