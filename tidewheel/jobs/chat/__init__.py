"""Chat jobs: request publishing, reply parsing and matching, and rule-based responses."""
