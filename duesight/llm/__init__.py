"""Training-data preparation over a documents table: each module holds one operator."""
