"""Customer orders: spend statistics, baskets, segments and recommendations."""
