from rateloom.cli import main

main()
