from comove.cli import main

main()
