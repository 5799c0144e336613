from oddsflow.cli import main

main()
