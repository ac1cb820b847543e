from saltwedge.cli import main

main()
