-- Outcomes of each offer group's first Moneyline market.
SELECT pollId, offerPos, eventId, outcomePos, label, oddsAmerican, price, line
FROM market_outcomes
WHERE oddType = 'Moneyline'
