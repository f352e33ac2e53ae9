"""Developer survey analyses of the programming languages that respondents use and want to use."""
