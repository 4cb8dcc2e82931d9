"""Models trained on word counts and traffic volumes."""
