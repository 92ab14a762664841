"""Graph analyses of invitations and memberships."""
