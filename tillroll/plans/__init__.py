"""Models, checks, reports and jobs built from the operators."""
