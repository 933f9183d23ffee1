"""Domain jobs: tapes, macro inputs, arrears, risk, IFRS 9, reports, controls."""
