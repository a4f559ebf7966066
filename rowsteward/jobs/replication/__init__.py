"""Change data capture (CDC) for the sales table: replay, publishing, subscriptions and replica audits."""
