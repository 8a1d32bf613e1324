from tonemill.cli import main

main()
