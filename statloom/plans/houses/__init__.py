"""Home sales: loading raw files, describing prices and estimating appraised values."""
