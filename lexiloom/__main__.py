from lexiloom.cli import main

main()
