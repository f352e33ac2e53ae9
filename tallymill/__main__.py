from tallymill.jobs.run_query import main

main()
