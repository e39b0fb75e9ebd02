from tidewell.cli import main

main()
