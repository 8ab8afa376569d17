from hireledger.cli import main

main()
