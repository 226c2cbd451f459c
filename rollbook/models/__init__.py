"""Machine learning models for learners, courses and questions."""
