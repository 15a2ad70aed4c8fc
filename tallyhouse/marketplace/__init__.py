"""Analytics for a services marketplace: customer job posts, provider bids and bookings."""
