from sprintlake.cli import main

main()
