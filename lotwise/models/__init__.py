"""Models trained on historical auctions: sale probability, pricing, segmentation and recommendations."""
