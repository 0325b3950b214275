from spendcurve.cli import main

main()
