"""Reports composed from the operators: scorecards, ledgers, cost matrices and the monthly close."""
