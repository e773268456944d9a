from courtform.cli import main

main()
