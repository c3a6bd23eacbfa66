from termsight.cli import main

main()
