"""The shop's jobs and reports as DataFrame plans."""
