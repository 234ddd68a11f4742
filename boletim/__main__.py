from boletim.cli import main

main()
