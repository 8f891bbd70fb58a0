"""Review and post reports, each implemented as a DataFrame transformation."""
