"""Reading and writing: table folders, dated snapshots, the CSV report,
uploaded CSV files, and a distributed generator of synthetic records."""
