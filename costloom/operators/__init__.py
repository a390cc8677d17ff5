"""DataFrame transformations that implement the business logic for all reports and analyses."""
