from tallyhouse.llm.cli import main

main()
